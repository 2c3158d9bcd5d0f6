"""Statistical models and solvers. Training is distributed, and only fixed-size parameters reach the driver."""
