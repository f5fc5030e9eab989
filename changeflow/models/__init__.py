"""Lightweight models trained on the change feeds. Feature engineering, training and scoring all run on Spark."""
