-- With no filter every distinct database name is selected.
SELECT DISTINCT database_name FROM db_objects
