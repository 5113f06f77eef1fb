"""Genre classifiers: random forest, boosted detectors, a linear baseline and a neural network."""
