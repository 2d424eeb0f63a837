"""Support ticket classification and classifier evaluation."""
