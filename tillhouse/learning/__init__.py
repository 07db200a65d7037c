"""Models trained on the tables: text classifiers, forecasts, customer segments and product effects."""
