"""Population estimation from survey responses: weighting, sampling, standard errors and covariate-adjusted comparisons."""
