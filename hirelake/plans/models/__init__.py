"""Jobs that fit models to the hires for imputation, forecasting, department clustering and anomaly detection."""
