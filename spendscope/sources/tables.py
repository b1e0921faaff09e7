"""Source tables with declared column lists, and the stored tables of a run.

Every source is read with an explicit column list so that Catalyst prunes the
parquet scan to the columns a job really uses.  A stored table is a folder of
numbered versions.  A write adds a version and never touches an earlier one, so
readers keep the version they started with and a failed write changes nothing.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

# Columns of tender lines, in a full extract and in a delivery of new publications.
_LINE_COLUMNS = [
    "ano", "id_compra", "id_compra_item", "cnpj_orgao", "codigo_unidade",
    "numero_item_compra", "nome_tipo_item", "codigo_item_catalogo", "descricao_resumida",
    "descricao_detalhada", "unidade_medida", "situacao_item", "criterio_julgamento",
    "quantidade", "valor_unitario_estimado", "valor_total", "quantidade_resultado",
    "valor_unitario_resultado", "valor_total_resultado", "id_fornecedor", "nome_fornecedor",
    "indicador_tem_resultado", "data_resultado", "data_inclusao_pncp",
]

# Declared columns of each source extract, in source order.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "catalogo_material": [
        "codigo_item", "codigo_grupo", "nome_grupo", "codigo_classe", "nome_classe",
        "codigo_pdm", "nome_pdm", "descricao_item", "indicador_item_ativo", "data_extracao",
    ],
    "contratacao_item": _LINE_COLUMNS,
    "contratacao_item_entrega": _LINE_COLUMNS,
    "contratacao_item_texto": ["id_compra_item", "texto", "data_inclusao_pncp"],
    "contratacao": [
        "id_compra", "ano", "sigla_uf", "nome_municipio", "cnpj_orgao", "nome_orgao", "esfera",
        "poder", "codigo_unidade", "nome_unidade", "modalidade", "modo_disputa",
        "situacao_compra", "indicador_srp", "indicador_contratacao_excluida",
        "data_publicacao_pncp",
    ],
    "fornecedor": [
        "cnpj", "cpf", "nome_razao_social", "sigla_uf", "nome_municipio", "porte_empresa",
        "natureza_juridica", "nome_cnae", "data_extracao",
    ],
    "referencia_aceita": ["arquivo", "conteudo"],
}


def path_exists(path: str) -> bool:
    """Whether ``path`` exists, on any file system that Spark reads."""
    sc = SparkSession.active().sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(sc._jsc.hadoopConfiguration()).exists(at)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder``: ``name.parquet`` if present, else ``name``."""
    single = os.path.join(folder, f"{name}.parquet")
    return single if path_exists(single) else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source ``name`` from ``folder`` (``name.parquet`` or a ``name`` directory)."""
    return spark.read.parquet(table_path(folder, name)).select(*SOURCE_COLUMNS[name])


# Folder name of a stored table's version: number and tag.
VERSION = "v{number:06d}-{tag}"


def _versions(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Paths of all versions of a stored table, written whole or not, oldest first."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    return sorted(os.path.join(folder, name, s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []


def stored_version(spark: SparkSession, folder: str, name: str) -> str | None:
    """Path of the latest version whose write committed (``_SUCCESS`` exists), if any."""
    return next((v for v in reversed(_versions(spark, folder, name)) if path_exists(f"{v}/_SUCCESS")), None)


def write_table(df: DataFrame, folder: str, name: str, tag: str = "table") -> str:
    """Write ``df`` as the next version of stored table ``name``; returns the version's path.

    It becomes the current version once the whole write has committed.
    """
    versions = _versions(df.sparkSession, folder, name)
    number = int(os.path.basename(versions[-1])[1:7]) + 1 if versions else 1
    path = os.path.join(folder, name, VERSION.format(number=number, tag=tag))
    df.write.parquet(path)
    return path


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current version of stored table ``name``."""
    path = stored_version(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {name!r} in {folder}")
    return spark.read.parquet(path)


def source_version(spark: SparkSession, folder: str) -> tuple:
    """(table, bytes, latest modification time) of every source table under ``folder``.

    Read from the file system's metadata only, so a changed extract gives a
    new version and stored results of the old one are not reused.
    """
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
    out = []
    for name in SOURCE_COLUMNS:
        path = hadoop_path(table_path(folder, name))
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(path):
            out.append((name, None, None))
            continue
        files = fs.listFiles(path, True)
        size, latest = 0, 0
        while files.hasNext():
            status = files.next()
            size += status.getLen()
            latest = max(latest, status.getModificationTime())
        out.append((name, size, latest))
    return tuple(out)


def version_tag(version: tuple) -> str:
    """Short name of a source version, for the tables that were derived from it."""
    return hashlib.sha256(repr(version).encode()).hexdigest()[:12]


@dataclass(frozen=True)
class SourceTables:
    """The four source extracts plus the accepted reference values."""

    catalogo_material: DataFrame
    contratacao_item: DataFrame
    contratacao: DataFrame
    fornecedor: DataFrame
    referencia_aceita: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SourceTables":
        return cls(**{field.name: read_table(spark, folder, field.name) for field in fields(cls)})
