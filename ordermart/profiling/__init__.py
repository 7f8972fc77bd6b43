"""Column profiles, sketches and samples that provide bounded summaries of tables of any size."""
