"""DataFrame operators: histograms, graph walks, words and runs."""
