SELECT * FROM members
