SELECT * FROM $load_stamp
