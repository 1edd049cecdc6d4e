"""The main report and its variants: mean daily hours of primary needs, work and leisure by employment, sex and age."""
