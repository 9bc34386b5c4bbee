SELECT *, CAST(NULL AS DATE) AS dataInstalacao FROM orgaos
