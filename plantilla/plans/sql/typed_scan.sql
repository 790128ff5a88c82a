SELECT * FROM absences
