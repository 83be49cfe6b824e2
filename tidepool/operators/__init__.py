"""DataFrame -> DataFrame operators: model, star schema, reports and checks."""
