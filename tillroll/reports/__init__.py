"""Dashboard metrics and analyses built on the models. Each function accepts either computed or stored models."""
