"""Supervised model training, topic discovery and model evaluation."""
