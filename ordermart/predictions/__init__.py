"""ML models trained on warehouse data: delivery, freight, complaints, categories and demand."""
