"""Scoring, estimation, segmentation and forecasting models trained on warehouse history."""
