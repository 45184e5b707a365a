"""Text classifiers, distributed training, and the model registry."""
