"""Model training, persistence, scoring with the saved model, and holdout evaluation."""
