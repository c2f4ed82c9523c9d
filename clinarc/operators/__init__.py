"""DataFrame -> DataFrame operators, one module per clinical area."""
