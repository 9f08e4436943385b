"""Zero curve validation, interpolation and cash flow discounting."""
