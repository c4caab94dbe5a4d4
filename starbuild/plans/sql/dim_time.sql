SELECT * FROM times
