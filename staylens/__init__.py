"""staylens: Spark jobs for predicting hospital readmission from encounter extracts.

The package validates an encounter extract, checks it for drift against a stored
baseline, derives history, medicine and diagnosis-code features, trains boosted
trees, keeps the better of champion and challenger, calibrates probabilities and
scores requests in batch or as a stream. Every operator takes and returns lazy
Spark DataFrames; the column names of the hospital extract are the defaults.
"""

__version__ = "0.1.0"
