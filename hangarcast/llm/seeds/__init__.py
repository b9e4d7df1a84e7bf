"""Small labelled seed datasets for training the classifiers until you supply your own labels."""
