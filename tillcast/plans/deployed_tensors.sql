-- The deployed model's tensors, as loaded back from saved model state.
SELECT tensor, shape, "values" FROM model_weights
