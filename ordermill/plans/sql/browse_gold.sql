SELECT * FROM gold WHERE data = (FROM newest)
