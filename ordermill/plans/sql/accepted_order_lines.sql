SELECT * EXCLUDE (motivo_rejeicao) FROM checked WHERE motivo_rejeicao IS NULL
