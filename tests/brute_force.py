"""Single-machine reference implementations used to verify the library's results."""

import csv
import hashlib
import io
import json
import re
import statistics
from datetime import date, datetime

import numpy as np

PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_END_SENTINEL = "\x01end\x01"


def read_delimited(body, separator=None):
    """Parse delimited text into non-empty records, or return None if a quote is unclosed."""
    text = body.removeprefix("\ufeff")
    reader = csv.reader(
        io.StringIO(f"{text}\n{_END_SENTINEL}", newline=""),
        delimiter=separator or detect_separator(text),
    )
    *records, last = (record for record in reader if record)
    return records if last == [_END_SENTINEL] else None


def detect_separator(body):
    return (
        "\t"
        if "\t" in body.removeprefix("\ufeff").lstrip("\r\n").split("\n")[0]
        else ","
    )


def read_json_objects(body):
    """Parse a JSON array of objects, or return None for any other input."""
    try:
        document = json.loads(body.removeprefix("\ufeff"), parse_constant=int)
    except (ValueError, AttributeError):
        return None
    is_table = isinstance(document, list) and all(
        isinstance(item, dict) for item in document
    )
    return document if is_table else None


def read_json_table(body):
    """Parse JSON into (column names, records by row label), or None for an unsupported layout."""

    def try_parse(text):
        try:
            return json.loads(text, parse_constant=int)
        except ValueError:
            return None

    text = (body or "").removeprefix("\ufeff")
    document = try_parse(text)
    if isinstance(document, dict) and all(
        isinstance(c, dict) for c in document.values()
    ):
        labels = dict.fromkeys(
            label for column in document.values() for label in column
        )
        return list(document), {
            x: {name: c.get(x) for name, c in document.items()} for x in labels
        }
    objects = read_json_objects(text)
    if objects is None:
        objects = [try_parse(line) for line in text.split("\n") if line.strip()] or [
            None
        ]
    if not all(isinstance(obj, dict) for obj in objects):
        return None
    names = dict.fromkeys(name for obj in objects for name in obj)
    return list(names), {str(position): obj for position, obj in enumerate(objects)}


def parse_field(text, data_type):
    """Parse a field as ``data_type``, or return None if it is empty or invalid."""
    pattern, convert = {
        "int": (r"[+-]?[0-9]+", lambda t: int(np.int32(int(t)))),
        "bigint": (r"[+-]?[0-9]+", lambda t: int(np.int64(int(t)))),
        "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", float),
        "decimal": (PLAIN_DECIMAL, float),
        "date": (_DATE_PATTERN, date.fromisoformat),
        "timestamp": (
            _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
            datetime.fromisoformat,
        ),
        "boolean": ("(?i)true|false", lambda t: t.lower() == "true"),
        "string": ("(?s).+", str),
    }[data_type]
    try:
        return (
            convert(text)
            if isinstance(text, str) and re.fullmatch(pattern, text)
            else None
        )
    except (ValueError, OverflowError):
        return None


def infer_type(texts):
    values = [text for text in texts if text]
    for data_type in ("int", "bigint", "double", "date", "timestamp", "boolean"):
        if values and all(
            parse_field(value, data_type) is not None for value in values
        ):
            return data_type
    return "string"


def pad_record(record, width):
    return [field or None for field in (record + [""] * width)[:width]]


def read_home_listing_fields(duck):
    """Return the raw home listing fields by column, in file and line order."""
    lines = duck.sql("FROM homes_csv ORDER BY file_id, line_no").fetchall()
    header = lines[0][-1].split(",")
    records = csv.reader(text for _, line_no, text in lines if line_no != 1 and text)
    return dict(
        zip(header, zip(*(pad_record(record, len(header)) for record in records)))
    )


def moments(values):
    if not values:
        return None, None, None, None
    std = float(statistics.stdev(values)) if len(values) > 1 else None
    return float(min(values)), float(max(values)), statistics.fmean(values), std


def training_mask(keys):
    """Return a boolean mask of the keys assigned to the training split."""
    digests = (hashlib.md5(f"42:{int(key)}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) % 100 < 80 for digest in digests], dtype=bool)


def finite_matrix(duck, table, columns):
    """Return a table's ``columns`` as a matrix, dropping rows with any non-finite value."""
    values = duck.sql(
        f"SELECT {', '.join(f'({name})::DOUBLE' for name in columns)} FROM {table}"
    )
    matrix = np.array(values.fetchall(), dtype=float)
    return matrix[np.isfinite(matrix).all(axis=1)]


def fit_elastic_net(x, y):
    """Fit the default elastic net by coordinate descent; return its coefficients and intercept."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / scale
    gram = z.T @ z / len(y)
    cov_zy = z.T @ (y - y.mean()) / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(2_000):
        for j in range(len(weights)):
            rho = cov_zy[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - 0.008, 0) / (1 + 0.002 / y.std())
    coefficients = weights / scale
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def elastic_net_loss(x, y, coefficients, intercept):
    weights = coefficients * x.std(axis=0)
    penalty = 0.008 * np.abs(weights).sum() + 0.001 * (weights**2).sum() / y.std()
    return ((x @ coefficients + intercept - y) ** 2).mean() / 2 + penalty


def predict_least_squares(x, y, new_x):
    """Fit ordinary least squares with an intercept and return predictions for ``new_x``."""
    solution, *_ = np.linalg.lstsq(np.c_[x, np.ones(len(x))], y)
    return np.c_[new_x, np.ones(len(new_x))] @ solution


def errors(predicted, actual):
    """Return RMSE, MAE and R-squared."""
    residuals = predicted - actual
    r2 = 1 - (residuals**2).mean() / actual.var() if actual.var() else None
    return np.sqrt((residuals**2).mean()), np.abs(residuals).mean(), r2


def find_nearest_centers(points, centers):
    """Return the index of each point's nearest center and the squared distance to it."""
    distances = ((points[:, None] - np.asarray(centers)) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def recentering_gain(points, centers):
    """Return the relative cost reduction from moving each center to its cluster's mean."""
    labels, distances = find_nearest_centers(points, centers)
    new_cost = sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )
    return 1 - new_cost / distances.sum()


def silhouette_scores(points, labels):
    """Compute each point's silhouette score from pairwise squared Euclidean distances."""
    clusters, cluster_idx = np.unique(labels, return_inverse=True)
    membership = np.eye(len(clusters))[cluster_idx]
    sizes = membership.sum(axis=0)
    sq_norms = (points**2).sum(axis=1)
    distance_sums = np.vstack(
        [
            (sq_norms[block, None] + sq_norms - 2 * points[block] @ points.T)
            @ membership
            for block in np.array_split(np.arange(len(points)), 1 + len(points) // 200)
        ]
    )
    intra_dist = (distance_sums * membership).sum(axis=1) / np.maximum(
        sizes[cluster_idx] - 1, 1
    )
    inter_dist = np.where(membership == 1, np.inf, distance_sums / sizes).min(axis=1)
    scores = (inter_dist - intra_dist) / np.maximum(
        np.maximum(intra_dist, inter_dist), 1e-300
    )
    return np.where(sizes[cluster_idx] > 1, scores, 0)
