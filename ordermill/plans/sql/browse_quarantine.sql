SELECT * FROM quarantine WHERE data = (FROM newest)
