"""Language identification using logistic regression on character n-grams."""
