"""Weakly supervised toxicity detection (Ratner et al., "Data Programming: Creating Large Training Sets, Quickly", 2016).

`voters` defines labeling functions: lexicons and regexes that each give a text a noisy label. `label_model` estimates
their accuracies and dependencies, and combines their votes into a probability that each text is toxic. `classifier`
trains a linear model on these soft labels, which also generalizes to words that no labeling function covers.
"""
