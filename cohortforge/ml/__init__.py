"""Feature scaling, PCA and patient clustering."""
