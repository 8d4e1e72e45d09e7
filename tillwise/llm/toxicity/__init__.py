"""Toxicity scoring with weak supervision.

``voters`` defines noisy labeling functions based on lexicons and regular expressions. ``label_model`` estimates their
accuracy and combines their votes into a probabilistic label per text. ``classifier``, the entry point, fits a linear
model to those labels using the features from ``terms``.
"""
