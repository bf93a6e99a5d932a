"""Study sync pipelines, and analytics on studies and their organizations."""
