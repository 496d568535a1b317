"""The four models, with their features, training, evaluation, registry and scoring."""
