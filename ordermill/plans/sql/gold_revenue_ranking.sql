SELECT * EXCLUDE (data) FROM gold WHERE data = (FROM newest)
