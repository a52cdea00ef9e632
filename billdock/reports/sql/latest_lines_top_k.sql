SELECT * FROM bill_lines ORDER BY id DESC LIMIT 10
