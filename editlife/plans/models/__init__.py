"""Models trained on the edit history to detect bad actors and to predict and explain edit lifetimes."""
