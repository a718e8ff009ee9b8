"""Forecasting, segmentation and other models fitted to sales data."""
