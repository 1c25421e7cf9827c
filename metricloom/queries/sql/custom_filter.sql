SELECT * FROM passing_readings
