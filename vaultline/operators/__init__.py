"""DataFrame operators: staging, historised loading, marts, metrics and checks."""
