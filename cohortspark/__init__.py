"""Spark DataFrame library for time-to-event cohort analytics.

Raw clinical sheets (patients, visits, per-target treatment plans) are
harmonised into tidy cohort tables, labelled with censoring-aware outcomes,
rolled up into per-patient features, used to train and cross-validate
risk and discrete-time survival models, and scored into probabilities and
individual survival curves, in batch or as a stream of service requests.
"""

__version__ = "0.1.0"
