SELECT *, order_date + (7 - isodow(order_date))::INT AS week_end FROM $sales
