SELECT * FROM cleaned_metrics
