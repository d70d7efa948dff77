"""Prediction and scoring models trained on the lake. Evaluation data is always held out."""
