-- Writing the matrices and reading them back changes nothing.
SELECT * FROM stored_matrices
