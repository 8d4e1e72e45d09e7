SELECT * FROM $sales
