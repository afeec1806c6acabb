"""DataFrame operators: friends, graph mining, recommendation, sketches,
regression diagnostics and bandit decisions."""
