"""Text quality filtering with a supervised classifier or unsupervised rules."""
