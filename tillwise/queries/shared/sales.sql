SELECT * EXCLUDE (status) FROM $joined_lines WHERE status = 'Completed'
