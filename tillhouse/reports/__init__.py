"""Read-only reports that transform bronze, silver and gold DataFrames for dashboards and audits."""
