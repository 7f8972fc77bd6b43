"""Data quality check types, check definitions, drill-downs and audits."""
