-- A merged mart cannot be told from a rebuilt one.
SELECT * FROM $sales_mart
