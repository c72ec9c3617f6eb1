"""Models, mart publishing and the batch load jobs built from the operators."""
