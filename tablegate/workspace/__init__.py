"""Restartable steps that publish their outputs to a store."""
