"""DataFrame-to-DataFrame operators and the small fitted models they use."""
