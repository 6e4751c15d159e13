"""Job pipelines that chain operators between source and target stores."""
