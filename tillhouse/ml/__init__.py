"""Machine learning models trained on order data.

Prediction jobs train only on data from before their cut-off date. They return actual outcomes
alongside the predictions so that accuracy can be monitored.
"""
