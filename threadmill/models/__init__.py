"""Spark ML models. Predictive models are trained only on data from before a cutoff time."""
