"""Forecasting, risk scoring, clustering and program evaluation on municipal results."""
