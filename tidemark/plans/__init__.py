"""Domain plans: bars, warehouse models, threads and model inference."""
