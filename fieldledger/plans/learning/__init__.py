"""Machine learning models that replace heuristic priority scores."""
