"""DataFrame operators: qualification, routing, balancing, layouts and delivery."""
