"""Machine learning models. Predictive models take a ``cutoff`` and use only data from before it."""
