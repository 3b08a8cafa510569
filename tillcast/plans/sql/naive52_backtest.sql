SELECT * FROM naive52_predictions
