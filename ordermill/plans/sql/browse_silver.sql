SELECT * FROM silver WHERE data = (FROM newest)
