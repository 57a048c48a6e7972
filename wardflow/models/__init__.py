"""Mortality models: logistic regression on the last time step and neural networks on sequences."""
